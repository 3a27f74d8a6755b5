-- with: report_figures
SELECT section, item, figure, title FROM report_figures
