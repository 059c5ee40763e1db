"""Py4J helpers for the Scala objects returned by Spark's parser and catalog."""

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_SEPARATOR = "\x1f"


def get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def items(collection: JavaObject) -> list:
    indexed_seq = collection.toIndexedSeq()
    return [indexed_seq.apply(index) for index in range(indexed_seq.size())]


def to_string_list(collection: JavaObject) -> list[str]:
    """Convert a Scala collection of non-empty strings to a list in a single JVM call."""
    return [name for name in collection.mkString(_SEPARATOR).split(_SEPARATOR) if name]


def fields(instance: JavaObject) -> dict[str, object]:
    """Return the field values of a case class instance, keyed by field name."""
    names = to_string_list(instance.productElementNames())
    return {name: instance.productElement(index) for index, name in enumerate(names)}


def copy_case_class(instance: JavaObject, **overrides: object) -> JavaObject:
    """Copy a case class instance, overriding the given fields."""
    return instance.copy(*(fields(instance) | overrides).values())
