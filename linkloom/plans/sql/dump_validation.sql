-- The reasons take precedence in reverse alphabetical order.
SELECT line_id, dump_date, dump_table, max(reason) AS reason
FROM dump_faults JOIN dump_lines USING (line_id)
GROUP BY ALL
