-- with: readable_datasets, dataset_keys
WITH RECURSIVE neighbours AS (
    SELECT a.dataset, b.dataset AS neighbour, key_column
    FROM dataset_keys a JOIN dataset_keys b USING (key_column)
), walks (dataset, steps) AS (
    SELECT dataset, 0 FROM dataset_keys WHERE key_column = 'subject_id'
    UNION
    SELECT neighbour, steps + 1 FROM walks JOIN neighbours USING (dataset)
    WHERE steps < (SELECT count(DISTINCT key_column) FROM dataset_keys)
), shortest AS (
    SELECT dataset, min(steps) AS joins FROM walks GROUP BY dataset
)
SELECT r.dataset, own.joins, (
    SELECT min(key_column) FROM neighbours n JOIN shortest nearer ON nearer.dataset = n.neighbour
    WHERE n.dataset = r.dataset AND nearer.joins = own.joins - 1) AS via_key
FROM readable_datasets r LEFT JOIN shortest own ON own.dataset = r.dataset
