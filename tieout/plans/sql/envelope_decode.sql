-- uses: decoded_cells
SELECT response_id, row_no, header, arg_max_null(cell, header_no) AS cell
FROM decoded_cells
GROUP BY ALL
