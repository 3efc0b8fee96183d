SELECT file_name, line FROM access_lines WHERE regexp_matches(line, '[^ \t\r\n]')
