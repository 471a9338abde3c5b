WITH charges AS (SELECT monthly_charges AS x FROM subscribers WHERE isfinite(monthly_charges)),
bins AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi,
           unnest(range(1, 31))::INT AS bin_no
    FROM charges
)
SELECT bin_no, lo + (bin_no - 1) * (hi - lo) / 30 AS bin_start, lo + bin_no * (hi - lo) / 30 AS bin_end,
       count(*) FILTER (least(floor((x - lo) / (hi - lo) * 30) + 1, 30) = bin_no) AS row_count
FROM bins, charges GROUP BY bin_no, lo, hi
