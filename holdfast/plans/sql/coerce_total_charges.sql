SELECT record_id, read.total_charges AS amount,
       CASE WHEN amount IS NOT NULL THEN 'number' WHEN uploaded.total_charges IS NULL THEN 'missing'
            WHEN replace(uploaded.total_charges, ' ', '') = '' THEN 'blank' ELSE 'unreadable' END AS outcome
FROM subscriber_uploads AS uploaded JOIN {{numeric_uploads}} AS read USING (record_id)
