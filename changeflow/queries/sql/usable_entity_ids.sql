SELECT partition_no, offset_no, qid FROM {{ messages }} WHERE qid <> ''
