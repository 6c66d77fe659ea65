-- Every column but the probability.
SELECT event_id, is_refund::INTEGER AS is_refund
FROM trade_order_events
WHERE dt > DATE '2026-06-01' AND is_refund IN (0, 1)
