FROM checked_rows
