"""Column layouts of the source feeds. CSV fields are mapped by position, never by header."""

from dataclasses import dataclass

from tillstar.functions.money import MONEY

SPARK_TYPES = {
    "long": "bigint",
    "money": MONEY,
    "date": "date",
    "timestamp": "timestamp_ntz",
    "boolean": "boolean",
    "text": "string",
}


@dataclass(frozen=True)
class Layout:
    """A table's name and the logical type of each column, in file order."""

    name: str
    kinds: dict[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.kinds)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {SPARK_TYPES[kind]}" for column, kind in self.kinds.items()
        )

    def first(self, count: int) -> "Layout":
        """Return a layout of the first `count` columns, for readers that need only those."""
        return Layout(self.name, dict(list(self.kinds.items())[:count]))


def _parse_layouts(**declarations: str) -> dict[str, Layout]:
    return {
        name: Layout(name, dict(column.split() for column in declaration.split(",")))
        for name, declaration in declarations.items()
    }


# The 13 tables of a batch, in load order.
BATCH_LAYOUTS = _parse_layouts(
    orders="""order_id long, customer_id long, order_status_id long, ship_address_id long,
        shipper_id long, order_date date, total_amount money""",
    order_items="order_id long, product_id long, quantity long, unit_price money",
    products="""product_id long, name text, description text, sku text, base_price money,
        created_at timestamp""",
    product_categories="product_id long, category_id long",
    categories="category_id long, name text, description text",
    customers="""customer_id long, first_name text, last_name text, email text, phone text,
        date_joined date""",
    addresses="""address_id long, customer_id long, line1 text, line2 text, city text, state text,
        postal_code text, country text, is_default boolean""",
    shippers="shipper_id long, name text, phone text, tracking_url_template text",
    order_statuses="order_status_id long, status_name text, description text",
    reviews="""review_id long, product_id long, customer_id long, rating long, review_text text,
        review_date date""",
    inventory="""inventory_id long, product_id long, quantity_available long, reorder_level long,
        last_updated timestamp""",
    customer_wishlist="customer_id long, product_id long, added_at timestamp",
    payments="""payment_id long, order_id long, payment_method text, payment_date date,
        amount money, status text""",
)

# The 11 tables of the dirty feed. Column names follow its headers and differ from BATCH_LAYOUTS.
DIRTY_LAYOUTS = _parse_layouts(
    customers="""Customer_id long, FirstName text, MiddleName text, LastName text, Email text,
        DateOfBirth date, Phone long, Age long""",
    sellers="Seller_id long, Name text, Phone text, Total_sales money",
    categories="Category_id long, Category_name text, Description text",
    products="""Product_id long, Product_name text, MRP money, Stock boolean, Brand text,
        Category_CategoryID long, Seller_Seller_id long""",
    orders="""Order_id long, Order_date timestamp, Order_amount money, Shipping_Date timestamp,
        Order_status text, Customer_customer_id long""",
    order_items="Order_Order_id long, Product_product_id long, MRP money, Quantity long",
    addresses="""Address_id long, Apart_no long, ApartName text, StreetName text, State text,
        City text, Pincode long, Customer_Customer_id long""",
    reviews="""Review_id long, Description text, Rating long, Product_Product_id long,
        Customer_Customer_id long""",
    payments="""Payment_id long, ORDER_Order_id long, PaymentMode text, Customer_Customer_id long,
        DateOfPayment timestamp""",
    wishlists="Wishlist_id long, Customer_id long, Created_at timestamp",
    deliveries="""Delivery_id long, Order_id long, Delivery_status text, Delivery_date timestamp,
        Courier text""",
)

# Allowed values for the dirty feed's statuses and payment modes, keyed by (table, column).
DIRTY_DOMAINS = {
    ("orders", "Order_status"): ("Pending", "Shipped", "Delivered", "Cancelled"),
    ("payments", "PaymentMode"): ("Card", "Cash", "UPI", "Wallet"),
    ("deliveries", "Delivery_status"): ("Pending", "Shipped", "Delivered"),
}
