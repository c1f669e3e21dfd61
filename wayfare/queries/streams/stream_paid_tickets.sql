SELECT * FROM {{load_paid_tickets}}
