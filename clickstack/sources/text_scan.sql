-- The lines of the text files: the text lines themselves.
SELECT value FROM text_lines
