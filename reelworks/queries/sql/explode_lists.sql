SELECT * FROM list_entries
