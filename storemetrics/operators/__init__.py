"""Domain-agnostic DataFrame operators for calendars, keys, ordering, sampling and graphs."""
