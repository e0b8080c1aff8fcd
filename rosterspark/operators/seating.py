"""Staffing one site in memory. ``proposal`` runs this inside its tasks.

Each date first gets a maximum matching of its slots and its free people. The roster is then
improved by moves that keep a date's number of filled slots: handing a slot to someone idle, and
swapping roles within a service. In order of importance, the aims are even loads in each period, few
shifts to confirm, rest between duties and changing roles. A move must serve one aim and harm none
before it. So the search ends, and then no slot could go to someone who has two shifts fewer.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Hashable
from dataclasses import dataclass, field
from itertools import combinations

# More days of rest than this make no difference.
FULL_REST_DAYS = 15


def _days_in_range(days: list[int], first: int, last: int) -> list[int]:
    return days[bisect_left(days, first) : bisect_left(days, last + 1)]


def _tally() -> dict:
    return defaultdict(int)


@dataclass(eq=False)
class Volunteer:
    """A person with the days they are free and their roles. Days are numbers, in ascending order.

    ``shifts`` counts their duties by period, ``experience`` by role, and ``turns`` by both.
    """

    days: list[int]
    roles: list[str]
    conditional: bool
    duties: list[int] = field(default_factory=list)
    shifts: dict[Hashable, int] = field(default_factory=_tally)
    turns: dict[tuple, int] = field(default_factory=_tally)
    experience: dict[str, int] = field(default_factory=_tally)

    def burden(self, day: int, period: Hashable, is_holder: bool = False) -> tuple:
        """What a shift comes on top of: their other shifts, a confirmation, and duties close by."""
        near = _days_in_range(
            self.duties, day - FULL_REST_DAYS + 1, day + FULL_REST_DAYS - 1
        )
        crowding = sum(
            [1 << (FULL_REST_DAYS - abs(day - other)) for other in near if other != day]
        )
        return self.shifts[period] - is_holder, self.conditional, crowding

    def claim(self, day: int, period: Hashable) -> tuple:
        """Lower goes first: least burdened, then fewest other chances soon, then fewest duties."""
        chances = _days_in_range(self.days, day, day + FULL_REST_DAYS)
        return *self.burden(day, period), len(chances), len(self.duties)

    def least_held(self, roles: list[str], period: Hashable) -> str:
        return min(
            roles, key=lambda role: (self.turns[period, role], self.experience[role])
        )


@dataclass(eq=False)
class Slot:
    """One role of one service. It counts towards the service's period, whatever its day."""

    day: int
    period: Hashable
    role: str
    holder: Volunteer | None = None

    def give_to(self, volunteer: Volunteer | None) -> None:
        if self.holder:
            self.holder.duties.remove(self.day)
            self._count(-1)
        self.holder = volunteer
        if volunteer:
            insort(volunteer.duties, self.day)
            self._count(1)

    def _count(self, change: int) -> None:
        self.holder.shifts[self.period] += change
        self.holder.turns[self.period, self.role] += change
        self.holder.experience[self.role] += change


Service = list[Slot]


class _DaySchedule:
    """The services of one date, and the people who are free for them."""

    def __init__(self, number: int, services: list[Service], free: list[Volunteer]):
        self.number = number
        self.services = services
        self.free = free
        self.slots = [slot for service in services for slot in service]
        self.periods = {slot.period for slot in self.slots}
        self.by_role = defaultdict(list)
        self.alike = defaultdict(list)
        for slot in self.slots:
            self.by_role[slot.role].append(slot)
            self.alike[slot.period, slot.role].append(slot)

    def fill(self) -> None:
        """Fill afresh as many slots as can be filled, with those who have the best claim."""
        for slot in self.slots:
            slot.give_to(None)
        period = self.slots[0].period
        crews = {role: [] for role in self.by_role}

        def seat(volunteer: Volunteer, searched: set[str]) -> bool:
            """Give a volunteer their least held free role, or move others about to make room."""
            if vacant := [
                r for r in volunteer.roles if len(crews[r]) < len(self.by_role[r])
            ]:
                crews[volunteer.least_held(vacant, period)].append(volunteer)
                return True
            for role in volunteer.roles:
                if role not in searched:
                    searched.add(role)
                    for place, other in enumerate(crews[role]):
                        if seat(other, searched):
                            crews[role][place] = volunteer
                            return True
            return False

        exhausted = set()
        for volunteer in sorted(self.free, key=lambda v: v.claim(self.number, period)):
            if not exhausted.issuperset(volunteer.roles):
                searched = set(exhausted)
                if not seat(volunteer, searched):
                    exhausted = searched
        for role, crew in crews.items():
            for slot, volunteer in zip(self.by_role[role], crew):
                slot.give_to(volunteer)

    def hand_over(self) -> bool:
        """Pass slots to idle people whom they burden less, and tell whether there were any."""
        serving = {slot.holder for slot in self.slots}
        moved = False
        idle = [volunteer for volunteer in self.free if volunteer not in serving]
        burdens = {p: {v: v.burden(self.number, p) for v in idle} for p in self.periods}
        for (period, role), slots in self.alike.items():
            burden = burdens[period]
            takers = [v for v in idle if role in v.roles and v not in serving]
            takers.sort(key=burden.get)
            held = {
                s: s.holder.burden(self.number, period, True) for s in slots if s.holder
            }
            for slot, taker in zip(sorted(held, key=held.get, reverse=True), takers):
                if burden[taker] >= held[slot]:
                    break
                slot.give_to(taker)
                serving.add(taker)
                moved = True
        return moved

    def vary_roles(self) -> bool:
        """Swap roles, vacant ones too, where that makes for fewer repeats; tell whether it did."""
        moved = False
        for service in self.services:
            if any(s.holder and s.holder.turns[s.period, s.role] > 1 for s in service):
                for a, b in combinations(service, 2):
                    if _repeats_saved(a, b.role) + _repeats_saved(b, a.role) > 0:
                        first, second = a.holder, b.holder
                        a.give_to(second)
                        b.give_to(first)
                        moved = True
        return moved


def _repeats_saved(slot: Slot, role: str) -> float:
    """How many repeats a slot's holder would be spared in another role."""
    if not slot.holder:
        return 0
    if role not in slot.holder.roles:
        return float("-inf")
    return (
        slot.holder.turns[slot.period, slot.role]
        - 1
        - slot.holder.turns[slot.period, role]
    )


def assign_volunteers(services: list[Service], volunteers: list[Volunteer]) -> None:
    """Give the slots of a site's services their holders. Earlier volunteers win ties.

    The dates are filled twice, so that early ones are settled knowing the later ones. After a move,
    only the dates that share its period or lie close to it are looked at again.
    """
    on_day = defaultdict(list)
    free = defaultdict(list)
    in_period = defaultdict(set)
    for service in services:
        on_day[service[0].day].append(service)
        in_period[service[0].period].add(service[0].day)
    for volunteer in volunteers:
        for number in volunteer.days:
            free[number].append(volunteer)
    numbers = sorted(on_day)
    days = {
        number: _DaySchedule(number, on_day[number], free[number]) for number in numbers
    }
    for number in numbers * 2:
        days[number].fill()

    unsettled = set(numbers)
    while unsettled:
        for number in sorted(unsettled):
            unsettled.discard(number)
            if days[number].hand_over() | days[number].vary_roles():
                unsettled.update(
                    _days_in_range(
                        numbers, number - FULL_REST_DAYS, number + FULL_REST_DAYS
                    )
                )
                unsettled.update(
                    *(in_period[period] for period in days[number].periods)
                )
