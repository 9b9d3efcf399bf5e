-- uses: statement_lines
FROM statement_lines
