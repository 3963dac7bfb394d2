-- Latest stored play of each listener, in epoch milliseconds.
SELECT listener_id, epoch_ms(max(played_ts)) AS cursor_ms FROM fact_listening_history GROUP BY listener_id
