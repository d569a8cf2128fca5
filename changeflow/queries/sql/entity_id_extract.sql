SELECT partition_no, offset_no, title_url, qid FROM {{ messages }}
