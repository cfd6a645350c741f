SELECT kind, record_id, amount AS text, value
FROM raw_texts
LEFT JOIN readable_amounts r ON r.text = amount
