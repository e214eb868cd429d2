SELECT partition_no, offset_no, ts, hex(payload) AS payload_hex FROM tick_messages
