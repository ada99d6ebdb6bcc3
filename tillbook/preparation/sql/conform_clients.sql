SELECT * FROM typed_clients
