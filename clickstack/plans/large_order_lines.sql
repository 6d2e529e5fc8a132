-- Order lines whose amount is above 3000.
SELECT ordernumber, amount FROM order_lines WHERE amount > 3000
