"""Schema definitions for datasets, their fields and their validation rules.

A schema is declared as ``{dataset: {field: options}}``, in Python, JSON or YAML. The options are:

``type``
    ``int``, ``float``, ``str`` or ``date``.
``range``, ``enum``, ``regex``
    Apply the rule of the same name, with the option's value as its argument.
``func``
    The name of a registered rule, or a list of names. These run after the three above.
``format``
    A ``strptime``-style date format, or a description of the pattern to show in error messages.
``foreign``
    ``dataset.field``: inherit that field's type and rules. Inherited rules run first.
``sensitive``
    Encrypt the field when a load is given a key, and never include its value in an error.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.dates import DAY_FORMAT, STANDARD_FORMATS, parse_date
from tillbook.functions.rules import Options, Requirement, find_rule
from tillbook.storage.files import open_file

SchemaDeclaration = Mapping[str, Mapping[str, Options]]

_SPARK_TYPES = {"int": "bigint", "float": "double", "str": "string", "date": "string"}
_RULES_WITH_ARGUMENT = ("range", "enum", "regex")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND, returning a true literal if there are none."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


@dataclass(frozen=True, eq=False)
class Field:
    """A field with its own and inherited validation rules, in evaluation order."""

    name: str
    type: str
    rules: tuple[tuple[str, Options], ...] = ()
    refers_to: str | None = None
    sensitive: bool = False
    date_format: str = DAY_FORMAT

    @property
    def has_own_date_format(self) -> bool:
        """Whether the field is a date in a custom format rather than year-first with hyphens."""
        return self.type == "date" and self.date_format not in STANDARD_FORMATS

    @property
    def spark_type(self) -> str:
        """The Spark type of the source column. Dates arrive as strings."""
        return _SPARK_TYPES[self.type]

    @cached_property
    def requirements(self) -> list[tuple[str, Requirement]]:
        """The ``(rule name, requirement)`` pairs for this column."""
        column = F.col(self.name)
        return [
            (name, find_rule(name)(column, options)) for name, options in self.rules
        ]

    @cached_property
    def is_valid(self) -> Column:
        """True if the value passes every rule, otherwise false or null."""
        return all_of(requirement.holds for _, requirement in self.requirements)

    @cached_property
    def typed(self) -> Column:
        """The column with date strings parsed as dates. Assumes the value is valid."""
        if self.has_own_date_format:
            return parse_date(F.col(self.name), self.date_format)
        return (
            F.col(self.name).try_cast("date")
            if self.type == "date"
            else F.col(self.name)
        )

    @cached_property
    def valid_value(self) -> Column:
        """The typed value if it is valid, otherwise null."""
        return F.when(self.is_valid, self.typed)


@dataclass(frozen=True, eq=False)
class Dataset:
    """The name and fields of one source record type."""

    name: str
    fields: tuple[Field, ...]

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    @property
    def field_names(self) -> list[str]:
        """The field names, in declaration order."""
        return [field.name for field in self.fields]

    @property
    def checked_fields(self) -> list[Field]:
        """The fields with at least one validation rule."""
        return [field for field in self.fields if field.rules]

    @property
    def sensitive_fields(self) -> list[Field]:
        """The fields to encrypt when a cipher key is provided."""
        return [field for field in self.fields if field.sensitive]

    @property
    def columns(self) -> dict[str, str]:
        """The Spark type of each source column, keyed by field name."""
        return {field.name: field.spark_type for field in self.fields}

    @cached_property
    def is_invalid(self) -> Column:
        """True if the row has any invalid value, otherwise false."""
        return ~all_of(field.is_valid for field in self.checked_fields).eqNullSafe(True)


class Schema:
    """All datasets in a feed, with foreign field references resolved."""

    def __init__(self, declaration: SchemaDeclaration):
        self._declaration = declaration
        self._datasets = {
            dataset: Dataset(
                dataset, tuple(self._resolve(f"{dataset}.{name}") for name in fields)
            )
            for dataset, fields in declaration.items()
        }

    @classmethod
    def from_file(cls, path: str) -> Schema:
        """Load a schema from a JSON or YAML file. YAML requires PyYAML."""
        with open_file(path) as file:
            text = file.read().decode()
        if path.endswith(".json"):
            return cls(json.loads(text))
        try:
            import yaml
        except ImportError as error:
            raise ImportError(
                "reading a YAML schema needs PyYAML; JSON works without"
            ) from error
        return cls(yaml.safe_load(text))

    def to_json(self) -> str:
        """Serialize the declaration to JSON for `from_file`, as a template for a custom schema."""
        return json.dumps(self._declaration, indent=2)

    def __getitem__(self, name: str) -> Dataset:
        return self._datasets[name]

    def __iter__(self) -> Iterator[Dataset]:
        return iter(self._datasets.values())

    @property
    def names(self) -> list[str]:
        """The dataset names, in declaration order."""
        return list(self._datasets)

    def with_rules(self, extra_rules: Mapping[str, Sequence[str]]) -> Schema:
        """Return a copy with the named rules appended to each given ``dataset.field``."""
        declaration = {
            dataset: dict(fields) for dataset, fields in self._declaration.items()
        }
        for field_path, rule_names in extra_rules.items():
            dataset, field = field_path.split(".")
            options = self._options(field_path)
            declaration[dataset][field] = {
                **options,
                "func": [*_get_rule_names(options), *rule_names],
            }
        return Schema(declaration)

    def _options(self, field_path: str) -> Options:
        dataset, _, field = field_path.partition(".")
        if field not in self._declaration.get(dataset, {}):
            raise ValueError(f"the schema has no field {field_path}")
        return self._declaration[dataset][field]

    def _resolve(self, field_path: str, visited: tuple[str, ...] = ()) -> Field:
        if field_path in visited:
            raise ValueError(
                f"foreign fields form a cycle: {' -> '.join((*visited, field_path))}"
            )
        options = self._options(field_path)
        inherited_rules = ()
        if "foreign" in options:
            target = self._resolve(options["foreign"], (*visited, field_path))
            options, inherited_rules = {**options, "type": target.type}, target.rules
            if target.type == "date":
                options["format"] = target.date_format
        if options.get("type") not in _SPARK_TYPES:
            raise ValueError(
                f"the type of {field_path} must be one of {list(_SPARK_TYPES)}"
            )
        rule_names = [
            name for name in _RULES_WITH_ARGUMENT if name in options
        ] + _get_rule_names(options)
        return Field(
            name=field_path.partition(".")[2],
            type=options["type"],
            rules=(*inherited_rules, *((name, options) for name in rule_names)),
            refers_to=options.get("foreign"),
            sensitive=options.get("sensitive", False),
            date_format=options.get("format", DAY_FORMAT),
        )


def _get_rule_names(options: Options) -> list[str]:
    names = options.get("func", [])
    return [names] if isinstance(names, str) else list(names)
