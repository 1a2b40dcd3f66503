"""Vectorized Viterbi decoding over the candidate lanes of many trajectory pieces.

Each node is a candidate lane for a point; every point also has a null-lane node for the off-map
state. A route selects one node per point, but may skip up to `MAX_SKIPPED` consecutive points as
outliers. To allow exact stitching, each piece after the first starts with a copy of the last
`PIECE_OVERLAP` points of the previous piece. Every route has a node on at least one of them.

Costs are negative log-likelihoods. They are summed as fixed-point integers, with a small node hash
as a tie-breaker, so the minimum-cost route does not depend on how a trajectory is split.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from wheeltrack.operators.pieces import align_batches_to_keys

TURN_COST = 0.5
LANE_CHANGE_COST = 3.0
OUTLIER_COST = 10.0
BREAK_COST = 22.0

MAX_SKIPPED = 2
PIECE_OVERLAP = MAX_SKIPPED + 1

CROSSING_SCHEMA = (
    "id string, piece long, entry long, exit long, cost long, cost_to_end long"
)
BOUNDARY_SCHEMA = "id string, piece long, entry long, exit long"
VISIT_SCHEMA = "id string, trip_no long, lane string, first_tick long, last_tick long, n_points long"

_COST_SCALE = 2**32
_TIE_BREAK_RANGE = 2**16
_UNREACHABLE_COST = 2**60


def _to_fixed_point(costs: np.ndarray) -> np.ndarray:
    return np.rint(costs * _COST_SCALE).astype(np.int64)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


class Lattice:
    """Nodes and transitions for a batch of complete pieces, sorted by piece and `step`."""

    def __init__(self, rows: pa.Table, starts: np.ndarray) -> None:
        self.rows, self.starts = rows, starts
        self.owners = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(rows))
        )
        steps = self.numbers("step")
        self.steps = steps - steps[starts][self.owners]
        self.steps_left = (
            np.maximum.reduceat(self.steps, starts)[self.owners] - self.steps
        )
        self.is_copy = (self.numbers("piece") > 0) & (self.steps < PIECE_OVERLAP)
        self.own_costs = (
            _to_fixed_point(self.numbers("cost"))
            + self.numbers("node") % _TIE_BREAK_RANGE
        )

        # Sort transition targets by step so that all pieces can be processed in lockstep.
        target_nodes = np.flatnonzero(~self.is_copy & (self.steps > 0))
        self.entered = target_nodes[np.argsort(self.steps[target_nodes], kind="stable")]
        sort_keys = self.owners * (self.steps.max() + 1 + PIECE_OVERLAP) + self.steps
        start, end = (
            np.searchsorted(sort_keys, sort_keys[self.entered] - n)
            for n in (PIECE_OVERLAP, 0)
        )
        self.move_offsets = np.r_[0, np.cumsum(end - start)]
        self.sources, self.targets = _concat_ranges(
            start, end - start
        ), self.entered.repeat(end - start)
        self.move_costs = self._move_costs(self.sources, self.targets)

    def numbers(self, name: str) -> np.ndarray:
        return self.rows[name].fill_null(0).to_numpy()

    def _codes(self, name: str) -> np.ndarray:
        return (
            self.rows[name]
            .combine_chunks()
            .dictionary_encode()
            .indices.fill_null(-1)
            .to_numpy()
        )

    def _move_costs(self, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        lane = self._codes("lane")
        edge = self._codes("edge")
        trip = self.numbers("trip_no")
        entry_cost = self.numbers("entry_cost")
        exit_cost = self.numbers("exit_cost")
        is_connected = self.numbers("to_node")[src] == self.numbers("from_node")[dst]
        turn_cost = np.where(
            is_connected, exit_cost[src] + TURN_COST + entry_cost[dst], BREAK_COST
        )
        same_edge_cost = np.abs(
            entry_cost[dst] - entry_cost[src]
        ) + LANE_CHANGE_COST * (lane[src] != lane[dst])
        drive_cost = np.minimum(
            turn_cost, np.where(edge[src] == edge[dst], same_edge_cost, BREAK_COST)
        )
        # Leaving and re-entering the map each cost half of BREAK_COST.
        break_cost = BREAK_COST / 2 * (lane[src] >= 0) + BREAK_COST / 2 * (
            lane[dst] >= 0
        )
        is_drivable = (break_cost == BREAK_COST) & (trip[src] == trip[dst])
        costs = np.where(is_drivable, np.minimum(drive_cost, break_cost), break_cost)
        n_skipped = self.steps[dst] - self.steps[src] - 1
        return _to_fixed_point(costs + OUTLIER_COST * n_skipped) + self.own_costs[dst]

    def opening_costs(self) -> np.ndarray:
        """Return the cost of starting a trajectory's route at each node."""
        can_start = ~self.is_copy & (self.steps < PIECE_OVERLAP)
        return np.where(
            can_start,
            _to_fixed_point(OUTLIER_COST * self.steps) + self.own_costs,
            _UNREACHABLE_COST,
        )

    def cheapest(self, path_costs: np.ndarray) -> np.ndarray:
        """Run the Viterbi forward pass in place on each column of initial costs."""
        step_bounds = np.flatnonzero(
            np.diff(self.steps[self.entered], prepend=-1, append=-1)
        )
        for start, end in pairwise(step_bounds.tolist()):
            nodes = self.entered[start:end]
            offsets = self.move_offsets[start : end + 1]
            transitions = slice(offsets[0], offsets[-1])
            candidate_costs = (
                path_costs[self.sources[transitions]]
                + self.move_costs[transitions, None]
            )
            min_costs = np.minimum.reduceat(candidate_costs, offsets[:-1] - offsets[0])
            path_costs[nodes] = np.minimum(path_costs[nodes], min_costs)
        return path_costs

    def crossings(self) -> pa.Table:
        """Return the minimum cost through each piece for every reachable `entry` and `exit` pair.

        Entries are nodes in the leading overlap, and exits are nodes near the end of the piece.
        The first piece of a trajectory has an entry of 0.
        """
        local_indices = np.arange(len(self.rows)) - self.starts[self.owners]
        path_costs = np.full(
            (len(local_indices), local_indices[self.is_copy].max(initial=0) + 1),
            _UNREACHABLE_COST,
        )
        path_costs[:, 0] = self.opening_costs()
        path_costs[self.is_copy, local_indices[self.is_copy]] = 0
        path_costs = self.cheapest(path_costs)
        exits, entry_offsets = np.nonzero(
            (path_costs < _UNREACHABLE_COST)
            & (self.steps_left < PIECE_OVERLAP)[:, None]
        )
        nodes = self.numbers("node")
        return pa.table(
            {
                "id": self.rows["id"].take(exits),
                "piece": self.rows["piece"].take(exits),
                "entry": (nodes * self.is_copy)[
                    self.starts[self.owners[exits]] + entry_offsets
                ],
                "exit": nodes[exits],
                "cost": path_costs[exits, entry_offsets],
                "cost_to_end": _to_fixed_point(OUTLIER_COST * self.steps_left[exits]),
            }
        )

    def route(self) -> np.ndarray:
        """Return the node indices of each piece's best route, from `entry` to `exit` if set."""
        nodes = self.numbers("node")
        exits = self.numbers("exit")
        initial_costs = np.where(
            nodes == self.numbers("entry"), 0, self.opening_costs()
        )
        path_costs = self.cheapest(initial_costs[:, None])[:, 0]
        is_best = path_costs[self.sources] + self.move_costs == path_costs[self.targets]
        backpointers = np.full(len(nodes), -1)
        backpointers[self.targets[is_best]] = self.sources[is_best]

        can_end = np.where(exits, nodes == exits, self.steps_left < PIECE_OVERLAP)
        final_costs = np.where(
            can_end,
            path_costs + _to_fixed_point(OUTLIER_COST * self.steps_left),
            _UNREACHABLE_COST,
        )
        current = np.lexsort([final_costs, self.owners])[self.starts]
        route = []
        while len(current):
            route.append(current)
            current = backpointers[current][backpointers[current] >= 0]
        return np.concatenate(route)

    def visits(self) -> pa.Table:
        """Run-length encode the route by lane, including null lanes. Overlap copies are dropped."""
        is_new_point = np.diff(self.steps, prepend=-1) != 0
        is_new_point[self.starts] = True
        points = np.flatnonzero(is_new_point)
        route = self.route()
        route = route[pc.is_valid(self.rows["lane"]).to_numpy()[route]]
        matched = np.full(len(points), -1)
        matched[np.cumsum(is_new_point)[route] - 1] = route
        points, matched = points[~self.is_copy[points]], matched[~self.is_copy[points]]

        lanes = np.r_[self._codes("lane"), -1][matched]
        run_keys = np.stack(
            [self.owners[points], self.numbers("trip_no")[points], lanes]
        )
        run_starts = np.flatnonzero(np.diff(run_keys, prepend=-2).any(axis=0))
        n_points = np.diff(run_starts, append=len(points))
        return pa.table(
            {
                "id": self.rows["id"].take(points[run_starts]),
                "trip_no": self.rows["trip_no"].take(points[run_starts]),
                "lane": self.rows["lane"].take(
                    pa.array(matched[run_starts], mask=lanes[run_starts] < 0)
                ),
                "first_tick": self.rows["tick"].take(points[run_starts]),
                "last_tick": self.rows["tick"].take(points[run_starts + n_points - 1]),
                "n_points": n_points,
            }
        )


def piece_crossings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, starts in align_batches_to_keys(batches):
        yield from Lattice(rows, starts).crossings().to_batches()


def piece_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, starts in align_batches_to_keys(batches):
        yield from Lattice(rows, starts).visits().to_batches()


def cheapest_borders(crossings: pd.DataFrame) -> pd.DataFrame:
    """Return each piece's `entry` and `exit` on the globally optimal route of one trajectory."""
    exit_costs, best_by_piece = pd.Series([0]), []
    for _, piece_df in crossings.groupby("piece"):
        path_costs = (
            piece_df["cost"]
            + exit_costs[piece_df["entry"]].to_numpy()
            - exit_costs.min()
        )
        best = (
            piece_df.assign(cost=path_costs).sort_values("cost").drop_duplicates("exit")
        )
        best_by_piece.append(best.set_index("exit", drop=False))
        exit_costs = best_by_piece[-1]["cost"]
    node = (exit_costs + best_by_piece[-1]["cost_to_end"]).idxmin()
    boundaries = []
    for best in reversed(best_by_piece):
        boundaries.append(best.loc[[node], ["id", "piece", "entry", "exit"]])
        node = best.at[node, "entry"]
    return pd.concat(boundaries, ignore_index=True)
