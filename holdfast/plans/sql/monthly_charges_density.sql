WITH charges AS (SELECT monthly_charges AS x FROM subscribers WHERE isfinite(monthly_charges)),
points AS (
    SELECT *, lo + point_no * (hi - lo) / 199 AS charge
    FROM (
        SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(*), -0.2) AS h,
               unnest(range(200))::INT AS point_no
        FROM charges
    )
    WHERE lo < hi
),
curve AS (
    SELECT point_no, charge, n * (hi - lo) / 30 AS scale,
           sum(exp(-pow((charge - x) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS height
    FROM points, charges GROUP BY point_no, charge, n, lo, hi, h
)
SELECT point_no, charge, if(height < 1e-12, 0, height) AS density, density * scale AS scaled_count FROM curve
