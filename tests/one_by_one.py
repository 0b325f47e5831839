"""Applying requests the obvious way, one at a time on dictionaries, to compare the jobs with."""

import re

from rowtrail.sources.tables import (
    AUDIT_LOG,
    CHANGE_REQUESTS,
    CUSTOMERS,
    GROUPS,
    ORDER_ITEMS,
    ORDERS,
    STUDENTS,
    STUDENTS_LOG,
)

MAX_LENGTHS = {"name": 100, "full_name": 100, "product_name": 100, "comment_text": 200}
PARENTS = {
    ORDERS: ("customer_id", CUSTOMERS, "no_customer"),
    ORDER_ITEMS: ("order_id", ORDERS, "no_order"),
}
CHILDREN = {
    CUSTOMERS: (ORDERS, "customer_id", "has_orders"),
    ORDERS: (ORDER_ITEMS, "order_id", "has_items"),
    GROUPS: (STUDENTS, "group_id", None),
}


class ReferenceDatabase:
    """``rows`` by table and key, the ``log`` of (table, action, old, new, time) and a receipt per request."""

    def __init__(self, contents, specs):
        self.rows = {
            spec: {row[spec.key]: dict(row) for row in contents[spec]} for spec in specs
        }
        self.log, self.receipts = [], []
        by_name = {spec.name: spec for spec in specs}
        once = {
            (each["requested_at"], each["request_id"]): each
            for each in contents[CHANGE_REQUESTS]
        }
        named = [
            (by_name.get((once[moment]["table_name"] or "").upper()), once[moment])
            for moment in sorted(once)
        ]
        self._requests = [
            (spec, (each["query_type"] or "").upper(), each)
            for spec, each in named
            if spec
        ]
        used = {
            spec: self._mentioned_keys(spec) | _logged_keys(contents, spec)
            for spec in specs
        }
        self._last_keys = {
            spec: max(keys - {None}, default=0) for spec, keys in used.items()
        }
        for spec, action, each in self._requests:
            if action in ("INSERT", "UPDATE", "DELETE"):
                self._apply(spec, action, each)

    def _mentioned_keys(self, spec):
        keys = {
            *self.rows[spec],
            *(
                _get_request_key(spec, each)
                for table, _, each in self._requests
                if table == spec
            ),
        }
        if spec in CHILDREN:
            child, link, _ = CHILDREN[spec]
            keys |= {row[link] for row in self.rows[child].values()}
            writing = ((child, "INSERT"), (child, "UPDATE"))
            writes = (
                each
                for table, action, each in self._requests
                if (table, action) in writing
            )
            keys |= {_get_provided_values(child, each).get(link) for each in writes}
        return keys

    def _apply(self, spec, action, each):
        key, given = _get_request_key(spec, each), _get_provided_values(spec, each)
        if action == "INSERT":
            now = each["requested_at"].replace(microsecond=0)
            defaults = {"created_at": now, "order_date": now, "c_val": 0}
            given = {
                column: given.get(column, defaults.get(column))
                for column in spec.columns
            }
        outcome = self._refusal(spec, action, key, given) or "applied"
        if outcome == "applied":
            if key is None:
                key = self._last_keys[spec] = self._last_keys[spec] + 1
            if spec == GROUPS and action == "DELETE":
                for student in sorted(self._children(spec, key)):
                    self._write(STUDENTS, "DELETE", student, {}, each)
                    self.receipts.append(
                        (each["request_id"], "STUDENTS", "DELETE", student, "cascaded")
                    )
            self._write(spec, action, key, given, each)
        self.receipts.append((each["request_id"], spec.name, action, key, outcome))

    def _refusal(self, spec, action, key, given):
        table = self.rows[spec]
        if action != "INSERT" and key not in table:
            return "not_found"
        if action == "DELETE":
            return spec in CHILDREN and self._children(spec, key) and CHILDREN[spec][2]
        if any(
            len(given.get(column) or "") > limit
            for column, limit in MAX_LENGTHS.items()
        ):
            return "too_long"
        if given.get("full_name", "") is None:
            return "no_full_name"
        if spec in PARENTS:
            link, parent, reason = PARENTS[spec]
            if link in given and given[link] not in self.rows[parent]:
                return reason
        if action == "INSERT" and key in table:
            return "duplicate_key"
        if spec == GROUPS and given.get("name") is not None:
            return (
                any(
                    row["name"] == given["name"]
                    for row in table.values()
                    if row["id"] != key
                )
                and "duplicate_name"
            )
        return None

    def _children(self, spec, key):
        child, link, _ = CHILDREN[spec]
        return [
            child_key for child_key, row in self.rows[child].items() if row[link] == key
        ]

    def _write(self, spec, action, key, given, each):
        old, new = self.rows[spec].pop(key, None), None
        if action != "DELETE":
            new = self.rows[spec][key] = {**(old or {}), **given, spec.key: key}
        self.log.append((spec, action, old, new, each["requested_at"]))
        for student, step in ((old, -1), (new, 1)) if spec == STUDENTS else ():
            group = student and self.rows[GROUPS].get(student["group_id"])
            if group and group["c_val"] is not None:
                group["c_val"] += step


def _logged_keys(contents, spec):
    if column := {STUDENTS: "id", GROUPS: "group_id"}.get(spec):
        return {
            entry[f"{side}_{column}"]
            for entry in contents[STUDENTS_LOG]
            for side in ("old", "new")
        }
    texts = (
        entry["pk_value"] or ""
        for entry in contents[AUDIT_LOG]
        if entry["table_name"] == spec.name
    )
    return {
        int(text)
        for text in texts
        if re.fullmatch("-?[0-9]+", text) and int(text) < 2**63
    }


def _get_request_key(spec, each):
    return each[spec.request_key or spec.key]


def _get_provided_values(spec, each):
    return {
        field.name: each[field.name]
        for field in spec.settable_fields
        if field.name in (each["set_columns"] or [])
    }
