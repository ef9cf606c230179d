"""Parse XML change messages from the legacy system's queue.

Each message has a ``message_id`` and a ``body``. The body holds one change feed record, with the header
as attributes and the fields as ordered child elements::

    <change file_source="WAYBILL" record_key="12" is_history="false" modification_count="3"
            source_deleted="false" modify_ts="2024-05-01 08:00:00" record_type="HDR">
      <field name="SHIP_NAME">Aurora</field><field name="CARGO_CD" null="true"/>
    </change>

Missing attributes are null. A field's value is its full text content, untrimmed. Other elements, attributes
and comments are ignored. Executors use Expat only to parse the XML; Spark casts and validates the header.
"""

from __future__ import annotations

import re
from base64 import b64decode
from typing import NoReturn
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from recordferry.functions.typed_values import ColumnType, canonical_text, is_invalid

MALFORMED, UNUSABLE = "malformed", "unusable"

TEXT, FLAG, NUMBER, MOMENT = map(ColumnType, ("varchar", "bit", "int", "datetime2"))
HEADER_TYPES = {
    "file_source": TEXT,
    "record_key": ColumnType("decimal", 30, 0),
    "record_type": TEXT,
    "is_history": FLAG,
    "modification_count": NUMBER,
    "source_deleted": FLAG,
    "dts_dttmsp": NUMBER,
    "create_ts": MOMENT,
    "modify_ts": MOMENT,
    "modify_id": TEXT,
}
# Attributes required to identify and order a change.
REQUIRED_HEADER_FIELDS = (
    "file_source",
    "record_key",
    "is_history",
    "modification_count",
    "source_deleted",
    "modify_ts",
)

FIELD_PAIRS_TYPE = pa.list_(pa.struct({"name": pa.string(), "value": pa.string()}))
PARSED_MESSAGE_TYPE = pa.struct(
    dict.fromkeys(["root", *HEADER_TYPES], pa.string())
    | {"field_pairs": FIELD_PAIRS_TYPE}
)


def _reject_doctype(*_declaration: object) -> NoReturn:
    raise ValueError("A document type could declare entities that expand without bound")


def _validate_xml_version(version: str, *_declaration: object) -> None:
    if not re.fullmatch(r"1\.[0-9]+", version):
        raise ValueError(f"There is no XML version {version}")


def _root(body: str) -> Element:
    """Parse an XML document and return its root element. Namespaces are not resolved, so names stay as written."""
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler, parser.StartDoctypeDeclHandler = (
        builder.data,
        _reject_doctype,
    )
    parser.XmlDeclHandler = _validate_xml_version
    parser.Parse(body, True)
    return builder.close()


def _extract_field_value(field: Element, packed_attribute: str | None) -> str | None:
    if field.get("null") == "true":
        return None
    if packed_attribute in field.attrib:
        return b64decode(
            "".join(field.attrib[packed_attribute].split()), validate=True
        ).decode()
    return "".join(field.itertext())


def _parts(body: str | None, packed_attribute: str | None) -> dict | None:
    try:
        root = _root(body or "")
        pairs = [
            (field.get("name"), _extract_field_value(field, packed_attribute))
            for field in root
            if field.tag == "field"
        ]
    except (expat.ExpatError, ValueError):
        return None
    return {name: root.get(name) for name in HEADER_TYPES} | {
        "root": root.tag,
        "field_pairs": pairs,
    }


def _cast_to_declared_type(raw: Column, column_type: ColumnType) -> Column:
    if column_type == FLAG:
        return F.when(raw.isin("true", "false"), raw == "true")
    return canonical_text(raw, column_type.spec()).try_cast(column_type.spark_type())


def parse_messages(
    messages: DataFrame, packed_attribute: str | None = None
) -> DataFrame:
    """Parse each message into a change feed row, using its ``message_id`` as the ``change_id``.

    Invalid messages get a ``fault`` and retain their ``body``. The fault is ``malformed`` if the body is null,
    is not a single well-formed document, or declares a DOCTYPE. It is ``unusable`` if the root is not ``change``,
    a header attribute is invalid, a required attribute is missing, or a required number or timestamp is blank.

    XML cannot contain control characters. If the producer base64-encodes such values into a field attribute,
    pass that attribute's name as ``packed_attribute``.
    """

    @F.arrow_udf(from_arrow_type(PARSED_MESSAGE_TYPE))
    def parse_xml(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_parts(body, packed_attribute) for body in bodies.to_pylist()],
            PARSED_MESSAGE_TYPE,
        )

    parsed = F.col("parts")
    header = {
        name: _cast_to_declared_type(parsed[name], column_type)
        for name, column_type in HEADER_TYPES.items()
    }
    is_usable = parsed["root"] == "change"
    for name in HEADER_TYPES:
        is_usable &= (
            F.col(name).isNotNull()
            if name in REQUIRED_HEADER_FIELDS
            else ~is_invalid(parsed[name], F.col(name))
        )
    fault = F.when(parsed.isNull(), MALFORMED).when(~is_usable, UNUSABLE)
    typed_df = messages.withColumn(
        "parts", parse_xml(F.try_validate_utf8("body"))
    ).withColumns(header)
    return typed_df.withColumn("fault", fault).select(
        F.col("message_id").alias("change_id"),
        *HEADER_TYPES,
        "parts.field_pairs",
        "fault",
        F.when(F.col("fault").isNotNull(), F.col("body")).alias("body"),
    )
