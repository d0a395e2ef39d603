-- uses: order_line_facts
SELECT DISTINCT * FROM order_line_facts
