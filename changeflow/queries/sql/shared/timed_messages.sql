-- The messages that have a usable event time.
SELECT * FROM {{ messages }} WHERE "timestamp" BETWEEN 0 AND 4102444799
