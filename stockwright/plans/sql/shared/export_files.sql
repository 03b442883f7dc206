SELECT file_path, file_name, table_name, fields AS header FROM (${split_lines}) WHERE line_no = 1
