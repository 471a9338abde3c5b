SELECT deployment_id, uploaded_at, tenure_group,
       count(*) FILTER (tenure BETWEEN first_month AND last_month) AS row_count,
       (row_number() OVER (PARTITION BY deployment_id, uploaded_at ORDER BY row_count DESC, first_month))::INT
           AS size_rank
FROM subscriber_uploads, {{tenure_groups}}
GROUP BY deployment_id, uploaded_at, tenure_group, first_month
