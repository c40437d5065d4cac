"""Declared layouts of the lake's typed tables.

Each table is an ordered list of leaves ``(output column, JSON path, type, via)``.
``via`` names the column job applied to the leaf: ``token`` (card token),
``time`` (time normalisation) or nothing. The parse schema of a table is derived
from its paths, and the union of all four schemas is what a record is parsed
with once, however many routes it reaches.

The output names are those of the existing lake and are deliberately irregular
(``riskReasons`` next to ``risk_reasons``, ``sand_box_id``, ``time_stamp``...);
they are spelled out rather than derived.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STRING = "string"
AMOUNT = "decimal(12,8)"

# Envelope columns appended to every table, in this order.
ENVELOPE_COLUMNS = ("topic_offset", "topic_time", "topic_date")


@dataclass(frozen=True)
class Leaf:
    name: str
    path: tuple[str, ...]
    dtype: str = STRING
    via: str | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    leaves: tuple[Leaf, ...]

    @property
    def columns(self) -> list[str]:
        return [leaf.name for leaf in self.leaves] + list(ENVELOPE_COLUMNS)

    def schema(self) -> T.StructType:
        """Parse schema of the payload, from the leaf paths."""
        return schema_of_paths([(leaf.path, leaf.dtype) for leaf in self.leaves])

    def subset(self, columns: list[str]) -> TableSpec:
        """The same table reduced to the named leaf columns (envelope columns always kept)."""
        return TableSpec(self.name, tuple(leaf for leaf in self.leaves if leaf.name in columns))

    def output_schema(self, with_topic: bool = False) -> T.StructType:
        fields = [T.StructField("topic", T.StringType())] if with_topic else []
        for leaf in self.leaves:
            fields.append(T.StructField(leaf.name, T.DataType.fromDDL(leaf.dtype)))
        fields += [T.StructField(c, T.StringType()) for c in ENVELOPE_COLUMNS]
        return T.StructType(fields)


def _L(name: str, path: str, dtype: str = STRING, via: str | None = None) -> Leaf:
    return Leaf(name, tuple(path.split(".")), dtype, via)


def schema_of_paths(paths: list[tuple[tuple[str, ...], str]]) -> T.StructType:
    """Nested struct schema holding every path, first-seen order, merging shared prefixes."""
    tree: dict = {}
    for path, dtype in paths:
        node = tree
        for part in path[:-1]:
            node = node.setdefault(part, {})
            if not isinstance(node, dict):
                raise ValueError(f"path {'.'.join(path)} crosses a leaf")
        existing = node.get(path[-1])
        if existing is not None and existing != dtype:
            raise ValueError(f"path {'.'.join(path)} declared as {existing} and {dtype}")
        node[path[-1]] = dtype

    def build(node: dict) -> T.StructType:
        return T.StructType(
            [
                T.StructField(k, build(v) if isinstance(v, dict) else T.DataType.fromDDL(v))
                for k, v in node.items()
            ]
        )

    return build(tree)


CLOSED = TableSpec(
    "closed",
    (
        _L("tid_id", "tid.id"),
        _L("tid_id_sha", "tid.id", via="token"),
        _L("tid_type", "tid.type"),
        _L("tid_tenant", "tid.tenant"),
        _L("time_stamp", "timestamp", via="time"),
        _L("event_type", "eventType"),
    ),
)

DEFAULT = TableSpec(
    "default",
    (
        _L("incident_list_id", "incidentListId"),
        _L("event_type", "eventType"),
        _L("time_stamp", "timestamp", via="time"),
        _L("parent_ACG_identifier", "parentACGIdentifier"),
        _L("tenant_identifier", "tenantIdentifier"),
        _L("user_name", "username"),
        _L("acg_alias", "acgAlias"),
        _L("sand_box_id", "sandboxId"),
        _L("tenant", "tenant"),
    ),
)

REVIEW = TableSpec(
    "review",
    (
        _L("financial_value", "financialValue"),
        _L("duration_in_seconds", "durationInSeconds"),
        _L("original_event_types", "originalEventTypes"),
        _L("rules", "rules"),
        _L("event_type", "eventType"),
        _L("model_outputs", "modelOutputs"),
        _L("tags", "tags"),
        _L("risk_reasons", "riskReasons"),
        _L("comments", "comment"),
        _L("review_status", "reviewStatus"),
        _L("incident_list_id", "incidentListId"),
        _L("user", "user"),
        _L("entity_id", "entity.id"),
        _L("entity_id_sha", "entity.id", via="token"),
        _L("entity_type", "entity.type"),
        _L("entity_tenant", "entity.tenant"),
        _L("time_stamp", "timestamp", via="time"),
    ),
)

_OE = "originatingEvent."

REVIEW_CASES = TableSpec(
    "review_cases",
    (
        _L("severity", "severity"),
        _L("financial_value", "financialValue"),
        _L("duration_in_seconds", "durationInSeconds"),
        _L("rules", "rules"),
        _L("event_type", "eventType"),
        _L("model_outputs", "modelOutputs"),
        _L("tags", "tags"),
        _L("score", "score"),
        _L("riskReasons", "riskReasons"),
        _L("comments", "comment"),
        _L("review_status", "reviewStatus"),
        _L("oe_event_id", _OE + "eventId"),
        _L("oe_schema_version", _OE + "schemaVersion"),
        _L("oe_bin", _OE + "bin"),
        _L("oe_card_type_product", _OE + "cardType.product"),
        _L("oe_card_type_reloadable", _OE + "cardType.reloadable"),
        _L("oe_card_type_funding_source", _OE + "cardType.fundingSource"),
        _L("oe_merchant_merchant_id", _OE + "merchant.merchantId"),
        _L("oe_merchant_city", _OE + "merchant.city"),
        _L("oe_merchant_country_code", _OE + "merchant.countryCode"),
        _L("oe_merchant_street", _OE + "merchant.street"),
        _L("oe_merchant_postal_code", _OE + "merchant.postalCode"),
        _L("oe_merchant_name", _OE + "merchant.name"),
        _L("oe_merchant_state", _OE + "merchant.state"),
        _L("oe_network_decline", _OE + "networkDecline"),
        _L("oe_event_type", _OE + "eventType"),
        _L("oe_mcc", _OE + "mcc"),
        _L("oe_account_number", _OE + "accountNumber"),
        _L("oe_transaction_id", _OE + "transactionId"),
        _L("oe_exp_date", _OE + "expDate"),
        _L("oe_mop", _OE + "mop"),
        _L("oe_transaction_type", _OE + "transactionType"),
        _L("oe_tenant_hierarchy_pgId", _OE + "tenantHierarchy.pgId"),
        _L("oe_tenant_hierarchy_orgId", _OE + "tenantHierarchy.orgId"),
        _L("oe_issuer_country_id", _OE + "issuerCountryId"),
        _L("oe_processed_transaction_id", _OE + "processedTransactionId"),
        _L("oe_event_time", _OE + "eventTime", via="time"),
        _L("oe_tenant_id", _OE + "tenantId"),
        _L("oe_internal_amount_base_value", _OE + "internalAmount.baseValue", AMOUNT),
        _L("oe_internal_amount_currency", _OE + "internalAmount.currency"),
        _L("oe_internal_amount_value", _OE + "internalAmount.value", AMOUNT),
        _L("oe_internal_amount_base_currency", _OE + "internalAmount.baseCurrency"),
        _L("oe_metadata_execution_expect_response", _OE + "_metadata.execution.expectResponse"),
        _L("oe_metadata_tenant_group_id", _OE + "_metadata.tenantGroupId"),
        _L("oe_metadata_system_event_id", _OE + "_metadata.systemEventId"),
        _L("oe_metadata_received_time", _OE + "_metadata.receivedTime", via="time"),
        _L("incident_list_id", "incidentListId"),
        _L("original_event_type", "originalEventType"),
        _L("user", "user"),
        _L("entity_id", "entity.id"),
        _L("entity_id_sha", "entity.id", via="token"),
        _L("entity_type", "entity.type"),
        _L("entity_tenant", "entity.tenant"),
        _L("time_stamp", "timestamp", via="time"),
    ),
)

TYPED_TABLES: tuple[TableSpec, ...] = (CLOSED, REVIEW, REVIEW_CASES, DEFAULT)
TABLES_BY_NAME = {spec.name: spec for spec in TYPED_TABLES}

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("json_data", T.StringType()),
        T.StructField("topic_offset", T.StringType()),
        T.StructField("topic_time", T.StringType()),
        T.StructField("topic_date", T.StringType()),
    ]
)


def paths_schema(*paths: str) -> T.StructType:
    """Parse schema holding just the given dotted text paths (``eventType`` is always added)."""
    wanted = list(dict.fromkeys(("eventType", *paths)))
    return schema_of_paths([(tuple(p.split(".")), STRING) for p in wanted])


def union_schema() -> T.StructType:
    """One parse schema that holds the leaves of every typed table."""
    paths = [(leaf.path, leaf.dtype) for spec in TYPED_TABLES for leaf in spec.leaves]
    return schema_of_paths(paths)


def top_level_members(spec: TableSpec) -> list[str]:
    """Declared top-level member names of a table's payload, in declaration order."""
    seen: list[str] = []
    for leaf in spec.leaves:
        if leaf.path[0] not in seen:
            seen.append(leaf.path[0])
    return seen


def nested_members(spec: TableSpec, parent: str) -> list[str]:
    """Declared member names directly under ``parent`` (for example ``originatingEvent``)."""
    seen: list[str] = []
    for leaf in spec.leaves:
        if leaf.path[0] == parent and len(leaf.path) > 1 and leaf.path[1] not in seen:
            seen.append(leaf.path[1])
    return seen
