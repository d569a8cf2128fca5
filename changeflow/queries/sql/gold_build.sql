SELECT * FROM {{ history_gold }}
