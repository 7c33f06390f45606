"""DuckDB SQL stating what each job returns, for cross-checking the Spark plans.

Each query's SQL lives in ``sql/<query>.sql`` and may read the views
``tracking_log``, ``zones``, ``countries``, ``device_types`` and
``api_responses`` plus the shared definitions ``auctions`` (the cleaned
auctions table), ``located`` (auctions with zone and local time),
``report_rows`` (the report table) and ``scored`` (fixed benchmark scores).
:func:`reference_sql` prepends the definitions a query uses.
"""

from __future__ import annotations

from importlib import resources

SHARED = ["auctions", "located", "report_rows", "scored"]
_NEEDS = {"located": ["auctions"], "report_rows": ["auctions", "located"], "scored": ["auctions"]}


def _text(name: str) -> str:
    return resources.files("bidlens.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("bidlens.plans").joinpath("sql")
    names = sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
    return [n for n in names if n not in SHARED]


def reference_sql(name: str) -> str:
    body = _text(name)
    used = [s for s in SHARED if s in body]
    needed: list[str] = []
    for s in used:
        for dep in _NEEDS.get(s, []) + [s]:
            if dep not in needed:
                needed.append(dep)
    needed = [s for s in SHARED if s in needed]
    if not needed:
        return body
    ctes = ",\n".join(f"{s} AS (\n{_strip_comments(_text(s))}\n)" for s in needed)
    body = _strip_comments(body).strip()
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))
