SELECT source_file, line_no, CAST(pos AS INTEGER) AS pos, token FROM corpus_tokens
