SELECT number::INT AS month, strftime(make_date(2000, number, 1), '%b') AS month_name,
       count(dod) AS deaths
FROM range(1, 13) months (number) LEFT JOIN patients ON month(dod) = number
GROUP BY number
