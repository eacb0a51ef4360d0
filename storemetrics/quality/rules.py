"""Constraint definitions shared by the checks that report violations and the loaders that enforce them."""

from storemetrics.operators.constraints import (
    Rule,
    foreign_key,
    max_length,
    not_null,
    positive,
)
from storemetrics.sources.tables import (
    BRANDS,
    CATEGORIES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    VIEWS,
    Table,
)

# The schema's string length limits, in code points.
MAX_NAME_LENGTH = 100
MAX_PHONE_LENGTH = 20
MAX_PRODUCT_NAME_LENGTH = 150

UNIQUE_COLUMNS = {
    BRANDS: ("id", "name"),
    CATEGORIES: ("id", "name"),
    CUSTOMERS: ("id", "email"),
    PRODUCTS: ("id",),
    VIEWS: ("id",),
    ORDERS: ("id",),
    ITEMS: ("id",),
}


def get_stored_table_rules() -> dict[Table, list[Rule]]:
    """Return the row-level rules for each of the seven stored tables."""
    return {
        BRANDS: [*not_null("id", "name"), *max_length(name=MAX_NAME_LENGTH)],
        CATEGORIES: [*not_null("id", "name"), *max_length(name=MAX_NAME_LENGTH)],
        CUSTOMERS: [*not_null("id"), *get_customer_rules()],
        PRODUCTS: [
            *not_null("id", "name", "price"),
            *max_length(name=MAX_PRODUCT_NAME_LENGTH),
        ],
        VIEWS: not_null("id", "view_timestamp"),
        ORDERS: not_null("id", "order_timestamp"),
        ITEMS: [*not_null("id", "quantity", "price_at_purchase"), positive("quantity")],
    }


def get_customer_rules() -> list[Rule]:
    """Return the rules for customer rows, in either the stored table or the feed."""
    return [
        *not_null("full_name", "email", "phone", "city"),
        *max_length(
            full_name=MAX_NAME_LENGTH,
            email=MAX_NAME_LENGTH,
            phone=MAX_PHONE_LENGTH,
            city=MAX_NAME_LENGTH,
        ),
    ]


def get_product_rules() -> list[Rule]:
    """Return the rules for product feed rows."""
    return [
        *not_null("brand_name", "category_name", "model_word", "raw_price"),
        *max_length(brand_name=MAX_NAME_LENGTH, category_name=MAX_NAME_LENGTH),
    ]


def get_view_rules() -> list[Rule]:
    """Return the rules for view feed rows, applied after the customer and product lookups."""
    return [
        *not_null("view_timestamp"),
        foreign_key("customer_id"),
        foreign_key("product_id"),
    ]


def get_basket_rules() -> list[Rule]:
    """Return the rules for basket feed rows, applied after the customer lookup by `with_parent`."""
    return [*not_null("order_timestamp"), foreign_key("customer_id")]


def get_item_rules() -> list[Rule]:
    """Return the rules for basket items, exploded to one item per row."""
    rules = [
        *not_null("product_id", "quantity"),
        foreign_key("product_id"),
        positive("quantity"),
    ]
    return [rule.within("items") for rule in rules]
