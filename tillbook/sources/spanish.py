"""Mappings between the shop schema and the Spanish schema of the operational database.

``from_spanish`` converts a source table, whether it was read over JDBC or from an export.
``create_spanish_views`` lets SQL written for that database run against a dataset.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.schema import STORED_TABLES, Field, Table
from tillbook.sources.dataset import Dataset

# Spanish table and column names. Columns must follow the field order of the shop schema.
SPANISH_TABLES = {
    "categories": ("categorias", "id nombre categoria_padre_id created_at"),
    "products": (
        "productos",
        "id sku nombre categoria_id precio costo stock_actual activo created_at",
    ),
    "customers": ("clientes", "id email nombre pais fecha_registro"),
    "sales_orders": ("pedidos", "id cliente_id estado total fecha_pedido"),
    "order_lines": (
        "detalle_pedidos",
        "id pedido_id producto_id cantidad precio_unitario",
    ),
    "payments": ("pagos", "id pedido_id monto metodo estado fecha_pago"),
    "stock_movements": (
        "inventario_movimientos",
        "id producto_id tipo cantidad motivo referencia_pedido_id fecha",
    ),
    "reviews": ("resenas", "id producto_id cliente_id calificacion comentario fecha"),
    "order_audit": (
        "auditoria_pedidos",
        "id pedido_id estado_anterior estado_nuevo modificado_en",
    ),
}

# Spanish translations of the values in the four enumerated domains.
SPANISH_VALUES = {
    "pending": "pendiente",
    "paid": "pagado",
    "shipped": "enviado",
    "delivered": "entregado",
    "cancelled": "cancelado",
    "succeeded": "exitoso",
    "failed": "fallido",
    "refunded": "reembolsado",
    "credit_card": "tarjeta_credito",
    "debit_card": "tarjeta_debito",
    "bank_transfer": "pse",
    "cash": "efectivo",
    "in": "entrada",
    "out": "salida",
}


def to_spanish(table: Table, df: DataFrame) -> DataFrame:
    """Translate column names and domain values to Spanish, leaving other values unchanged."""
    columns = []
    for field, spanish_name in get_spanish_fields(table):
        translations = {value: SPANISH_VALUES[value] for value in field.domain}
        columns.append(_translate_values(field.name, translations).alias(spanish_name))
    return df.select(*columns)


def from_spanish(table: Table, df: DataFrame) -> DataFrame:
    """Translate column names and domain values from Spanish and widen ids to the declared types."""
    columns = []
    for field, spanish_name in get_spanish_fields(table):
        translations = {SPANISH_VALUES[value]: value for value in field.domain}
        columns.append(_translate_values(spanish_name, translations).alias(field.name))
    return df.select(*columns).to(table.schema)


def create_spanish_views(shop: Dataset) -> None:
    """Register the stored tables as temporary views under their Spanish names."""
    for table in STORED_TABLES:
        to_spanish(table, shop[table.name]).createOrReplaceTempView(
            get_spanish_name(table)
        )


def get_spanish_name(table: Table) -> str:
    name, _ = SPANISH_TABLES[table.name]
    return name


def get_spanish_fields(table: Table) -> list[tuple[Field, str]]:
    """Return each field paired with its Spanish column name."""
    _, columns = SPANISH_TABLES[table.name]
    return list(zip(table.fields, columns.split(), strict=True))


def _translate_values(column: str, translations: Mapping[str, str]) -> Column:
    cases = [
        F.when(F.col(column) == source, target)
        for source, target in translations.items()
    ]
    return F.coalesce(*cases, F.col(column))
