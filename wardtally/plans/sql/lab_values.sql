-- Every lab result with its number as value, which is null if it is not numeric.
SELECT *, CASE WHEN regexp_full_match(valuenum, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND isfinite(TRY_CAST(valuenum AS DOUBLE))
               THEN TRY_CAST(valuenum AS DOUBLE) END AS value
FROM labevents
