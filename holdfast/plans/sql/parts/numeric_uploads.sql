WITH raw AS (FROM subscriber_uploads)
FROM {{with_numbers}}
