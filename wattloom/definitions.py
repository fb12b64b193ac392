"""Reference definitions of each query's expected result in DuckDB SQL, not optimised for scale.

Each definition is in the `sql` directory next to its query and can reference other definitions as
tables. Tests compare the Spark output against them; the jobs themselves never use them.
"""

import re
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with the definition's dependencies as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }

    def resolve_cte_order(definition: str) -> list[str]:
        dependencies = (
            table
            for table in _TABLE_NAME.findall(sql_by_name[definition])
            if table in sql_by_name
        )
        return [
            *(
                cte
                for dependency in dependencies
                for cte in resolve_cte_order(dependency)
            ),
            definition,
        ]

    ctes = ",\n".join(
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in dict.fromkeys(resolve_cte_order(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
