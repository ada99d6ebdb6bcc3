SELECT line_no, cart_id, trsx_id, client_id, date, cart_price,
       clients > 1 AS several_clients, dates > 1 AS several_dates, totals > 1 AS several_totals
FROM typed_lines JOIN cart_facts USING (cart_id)
WHERE several_clients OR several_dates OR several_totals
