SELECT column_name, category, row_count, share, code FROM vocabularies
