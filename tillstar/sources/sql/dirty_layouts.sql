-- The columns of the dirty feed's tables, by position.
SELECT table_name, generate_subscripts(columns, 1) AS column_position,
       split_part(unnest(columns), ' ', 1) AS column_name,
       split_part(unnest(columns), ' ', 2) AS kind
FROM (
    SELECT table_name, regexp_split_to_array(declaration, ',\s+') AS columns
    FROM (VALUES
        ('customers', 'Customer_id long, FirstName text, MiddleName text, LastName text,
                       Email text, DateOfBirth date, Phone long, Age long'),
        ('sellers', 'Seller_id long, Name text, Phone text, Total_sales money'),
        ('categories', 'Category_id long, Category_name text, Description text'),
        ('products', 'Product_id long, Product_name text, MRP money, Stock boolean, Brand text,
                      Category_CategoryID long, Seller_Seller_id long'),
        ('orders', 'Order_id long, Order_date timestamp, Order_amount money,
                    Shipping_Date timestamp, Order_status text, Customer_customer_id long'),
        ('order_items', 'Order_Order_id long, Product_product_id long, MRP money, Quantity long'),
        ('addresses', 'Address_id long, Apart_no long, ApartName text, StreetName text, State text,
                       City text, Pincode long, Customer_Customer_id long'),
        ('reviews', 'Review_id long, Description text, Rating long, Product_Product_id long,
                     Customer_Customer_id long'),
        ('payments', 'Payment_id long, ORDER_Order_id long, PaymentMode text,
                      Customer_Customer_id long, DateOfPayment timestamp'),
        ('wishlists', 'Wishlist_id long, Customer_id long, Created_at timestamp'),
        ('deliveries', 'Delivery_id long, Order_id long, Delivery_status text,
                        Delivery_date timestamp, Courier text')
    ) AS declared (table_name, declaration)
)
