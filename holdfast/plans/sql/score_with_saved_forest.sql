WITH raw AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM subscribers)
SELECT customer_id, probability, (probability > 0.5)::INT AS predicted FROM {{forest_scores}}
