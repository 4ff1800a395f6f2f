SELECT unnest(['csv', 'json']) AS file_format, seq, ts, editor, title, byte_diff, is_bot, summary
FROM page_edits
