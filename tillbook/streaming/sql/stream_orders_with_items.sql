SELECT sent.row_id AS order_row_id, item.row_id AS item_row_id, sent.order_id, product_id, quantity
FROM incoming_orders AS sent
LEFT JOIN incoming_order_items AS item
    ON sent.batch_id = item.batch_id AND sent.order_id = item.order_id
    AND abs(epoch_us(sent.sent_at) - epoch_us(item.sent_at)) <= 600000000
WHERE sent.order_id IS NOT NULL AND sent.sent_at IS NOT NULL
