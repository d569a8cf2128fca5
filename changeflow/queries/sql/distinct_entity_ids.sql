SELECT DISTINCT qid FROM {{ messages }} WHERE qid <> ''
