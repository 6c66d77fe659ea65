-- In whole cents, because DuckDB divides decimals as doubles. Halves go away from zero.
(
    sign(order_total_amount)
    * ((abs(order_total_amount) * 200 + order_count)::HUGEINT // nullif(2 * order_count, 0))
    * 0.01
)::DECIMAL(16, 2) AS avg_order_amount
