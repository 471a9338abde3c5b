WITH headings AS (
    SELECT *, regexp_extract(
        lead(line_text) OVER in_order || chr(10) || lead(line_text, 2) OVER in_order,
        '^ *\[ *\[ *(\d{1,18}) +(\d{1,18}) *\] *\n *\[ *(\d{1,18}) +(\d{1,18}) *\] *\] *$', ['tn', 'fp', 'fn', 'tp']
    ) AS cells
    FROM {{log_lines}} WINDOW in_order AS (PARTITION BY deployment_id ORDER BY line_no)
    QUALIFY regexp_full_match(message, 'EVALUATION \[[^\]]*\]: confusion matrix=')
)
SELECT deployment_id, line_no, ts, regexp_extract(message, '\[([^\]]*)\]', 1) AS model_name,
       TRY_CAST(cells.tn AS BIGINT) AS tn, TRY_CAST(cells.fp AS BIGINT) AS fp,
       TRY_CAST(cells.fn AS BIGINT) AS fn, TRY_CAST(cells.tp AS BIGINT) AS tp,
       if(tp + fp = 0, 0, tp / (tp + fp)) AS precision_score, if(tp + fn = 0, 0, tp / (tp + fn)) AS recall_score
FROM headings
