"""Readers of the raw inputs.

Inputs arrive either as files (JSON lines, CSV exports, Parquet tables, a
JDBC database) or as line tables with one row per text line of a file:
(source_file, line_no, line). ``read_text_lines`` turns files into such a
line table, so every parser here works the same on both.
"""
