-- An aggregate that renders one report's three rows of counts as its HTML page.
'<html><head><title>Change report</title></head><body><h1>Change report from '
|| strftime(min(period_start), '%Y-%m-%d %H:%M:%S') || '</h1><table border="1" cellspacing="0" cellpadding="4">'
|| '<tr><th>Table</th><th>INSERT</th><th>UPDATE</th><th>DELETE</th></tr>'
|| string_agg(format('<tr><td>{}</td><td>{}</td><td>{}</td><td>{}</td></tr>', table_name, n_insert, n_update, n_delete),
              '' ORDER BY list_position(['CUSTOMERS', 'ORDERS', 'ORDER_ITEMS'], table_name))
|| '</table></body></html>'
