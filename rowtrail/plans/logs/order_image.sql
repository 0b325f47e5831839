-- The text image of an order's columns.
concat('customer_id=', customer_id, ', order_date=', strftime(order_date, '%Y-%m-%d %H:%M:%S'),
       ', comment_text=', comment_text, ', amount=', ${printed_amount})
