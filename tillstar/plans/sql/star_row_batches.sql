-- uses: wide_fact
-- One row per row of the star, and one without a batch for each of its tables.
SELECT unnest(['dim_product', 'dim_customer', 'dim_shipper', 'dim_order_status', 'fact_order_item'])
           AS table_name,
       NULL::BIGINT AS batch_no
UNION ALL SELECT 'dim_product', batch_no FROM dim_product
UNION ALL SELECT 'dim_customer', batch_no FROM dim_customer
UNION ALL SELECT 'dim_shipper', batch_no FROM dim_shipper
UNION ALL SELECT 'dim_order_status', batch_no FROM dim_order_status
UNION ALL SELECT 'fact_order_item', batch_no FROM wide_fact
