SELECT kind, record_id, time AS text, value
FROM raw_texts
LEFT JOIN readable_times r ON r.text = time
