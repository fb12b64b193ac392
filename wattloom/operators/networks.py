"""Graph algorithms on the network of zones at each timestamp.

Timestamps are independent, and the number of areas bounds each graph's size regardless of data volume.
Spark therefore distributes timestamps across the cluster and each small graph is solved exactly in one task.
This needs a single shuffle, whereas iterative joins would need one per edge of the longest path.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_connected_components(nodes: DataFrame) -> DataFrame:
    """Add the `group_name` (smallest node name) and `group_size` of each node's connected component.

    `nodes` has one row per `for_date` and `node`, with a `neighbours` array and a `colour`.
    Two nodes share an edge if either lists the other as a neighbour and their colours match.
    """
    passthrough_ddl = nodes.drop("for_date", "neighbours").schema.toDDL()
    return _apply_per_timestamp(
        nodes,
        _label_components,
        f"{passthrough_ddl}, group_name STRING, group_size BIGINT",
    )


def trace_supply_shares(supplies: DataFrame) -> DataFrame:
    """Trace a marked portion of supply through the network, assuming proportional sharing at each node.

    Each row of `supplies` is an `amount` that `node` receives from `sender` at `for_date`. A null `sender`
    means local supply, of which `marked` is the portion to trace. Returns the `total` supply and its
    marked `share` for each node that has a local supply row.
    """
    return _apply_per_timestamp(
        supplies, _trace_shares, "node STRING, total DOUBLE, share DOUBLE"
    )


def _apply_per_timestamp(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` per `for_date`, passed to Arrow as epoch microseconds to avoid session time zone effects."""
    grouped = df.withColumn("for_date", F.unix_micros("for_date")).groupBy("for_date")
    result_df = grouped.applyInArrow(func, f"for_date BIGINT, {schema}")
    return result_df.withColumn("for_date", F.timestamp_micros("for_date"))


def _label_components(network: pa.Table) -> pa.Table:
    nodes = network["node"].to_pylist()
    colours = dict(zip(nodes, network["colour"].to_pylist(), strict=True))
    component_by_node = {node: {node} for node in nodes}
    for node, neighbours in zip(nodes, network["neighbours"].to_pylist(), strict=True):
        for neighbour in neighbours or ():
            if (
                neighbour in colours
                and colours[neighbour] == colours[node]
                and neighbour not in component_by_node[node]
            ):
                merged = component_by_node[node] | component_by_node[neighbour]
                component_by_node.update(dict.fromkeys(merged, merged))
    return (
        network.drop_columns("neighbours")
        .append_column(
            "group_name",
            pa.array([min(component_by_node[node]) for node in nodes], pa.string()),
        )
        .append_column(
            "group_size",
            pa.array([len(component_by_node[node]) for node in nodes], pa.int64()),
        )
    )


def _trace_shares(network: pa.Table) -> pa.Table:
    receivers = network["node"].to_pylist()
    senders = network["sender"].to_pylist()
    node_index = {
        name: i for i, name in enumerate(sorted({*receivers, *senders} - {None}))
    }
    num_nodes = len(node_index)
    row_idx = np.array([node_index[name] for name in receivers])
    is_local = np.array([name is None for name in senders])

    # One row per node. Columns: inflow from each node, local supply, marked portion of local supply.
    inflow = np.zeros((num_nodes, num_nodes + 2))
    np.add.at(
        inflow,
        (row_idx, [node_index.get(name, num_nodes) for name in senders]),
        network["amount"].to_numpy(),
    )
    np.add.at(
        inflow,
        (row_idx[is_local], num_nodes + 1),
        network["marked"].to_numpy()[is_local],
    )
    totals = inflow[:, :-1].sum(axis=1)
    shares = _solve_shares(inflow)

    local_supply = network.filter(is_local)
    local_idx = row_idx[is_local]
    result_cols = {"total": totals[local_idx], "share": shares[local_idx]}
    return pa.table(
        {
            "for_date": local_supply["for_date"],
            "node": local_supply["node"],
            **result_cols,
        }
    )


def _solve_shares(inflow: np.ndarray) -> np.ndarray:
    """Solve for the marked shares by eliminating each node and propagating its supply mix downstream.

    Uses Grassmann-Taksar-Heyman (GTH) state reduction. It avoids subtraction, so it is numerically stable
    for cycles whose flow far exceeds their production. A cycle with no production is treated as unmarked.
    """
    mix = inflow.copy()
    num_nodes = len(mix)
    for node in range(num_nodes):
        mix[node, node] = 0.0
        total_supply = mix[node, :-1].sum()
        if total_supply > 0:
            mix[node] /= total_supply
        else:
            mix[node, num_nodes] = 1.0
        downstream = np.flatnonzero(mix[:, node])
        mix[downstream] += np.outer(mix[downstream, node], mix[node])
        mix[downstream, node] = 0.0
    return np.minimum(mix[:, -1], 1.0)
