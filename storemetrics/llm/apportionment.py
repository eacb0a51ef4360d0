"""Apportionment methods that allocate a budget among a small number of parties using exact arithmetic."""

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction

_HALF = Fraction(1, 2)


def capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` in proportion to `weights`, redistributing any excess over a party's cap to the others."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    eligible_parties = (party for party, weight in enumerate(weights) if weight)
    for party in sorted(
        eligible_parties, key=lambda party: caps[party] / weights[party]
    ):
        shares[party] = min(
            Fraction(caps[party]), total * weights[party] / remaining_weight
        )
        total = total - shares[party]
        remaining_weight = remaining_weight - weights[party]
    return shares


def sainte_lague(
    votes: Sequence[Fraction | int], total_seats: int, caps: Sequence[int]
) -> list[int]:
    """Allocate each seat to the party below its cap with the highest Sainte-Lague quotient, votes / (2 * seats + 1).

    Ties go to the lowest index. Increasing `total_seats` never reduces a party's allocation. Quotients above a common
    divisor are counted with a single division, so runtime scales with the number of parties rather than seats.
    """
    if not any(votes):
        return [0] * len(votes)
    seats_per_vote = Fraction(max(total_seats - len(votes), 0)) / sum(votes)
    seats = [
        min(math.floor(vote * seats_per_vote + _HALF), cap)
        for vote, cap in zip(votes, caps, strict=True)
    ]
    quotient_heap: list[tuple[Fraction, int]] = []

    def push_next_quotient(party: int) -> None:
        if votes[party] and seats[party] < caps[party]:
            heapq.heappush(
                quotient_heap, (-Fraction(votes[party]) / (2 * seats[party] + 1), party)
            )

    for party in range(len(votes)):
        push_next_quotient(party)
    remaining_seats = total_seats - sum(seats)
    while remaining_seats and quotient_heap:
        _, party = heapq.heappop(quotient_heap)
        seats[party], remaining_seats = seats[party] + 1, remaining_seats - 1
        push_next_quotient(party)
    return seats
