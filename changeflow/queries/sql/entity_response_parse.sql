SELECT request_id, qid, label, "desc" FROM {{ answers }}
