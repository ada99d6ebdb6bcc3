SELECT * EXCLUDE (received_at) FROM typed_lines
