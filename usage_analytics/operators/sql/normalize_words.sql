SELECT DISTINCT token, word FROM corpus_tokens
