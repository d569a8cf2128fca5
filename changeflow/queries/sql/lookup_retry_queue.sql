SELECT * FROM {{ retry_queue }}
