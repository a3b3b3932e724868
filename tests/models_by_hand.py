"""Naive row-by-row reference implementations of the operators."""

from datetime import timedelta

ONE_DAY = timedelta(days=1)


def get_ordered_entries(rows):
    """Return distinct (day, code, type, symbol) entries, sorted by day and then first occurrence.

    The input rows must be in source line order.
    """
    cleaned = (
        (day, code, *(text and text.strip() for text in attributes))
        for day, code, *attributes in rows
        if day is not None and code is not None
    )
    return sorted(dict.fromkeys(cleaned), key=lambda entry: entry[0])


def merge_sequentially(existing_versions, entries):
    """Apply SCD Type 2 updates in order and return the dimension and each entry's (id, is_new)."""
    versions = [list(version) for version in existing_versions]
    next_id = max((version[0] for version in versions), default=0) + 1
    resolved_ids = []
    for day, code, *attributes in entries:
        matching_ids = []
        for version in versions:
            if version[1] == code and version[6]:
                if version[2:4] == attributes:
                    matching_ids.append(version[0])
                else:
                    version[5:7] = day - ONE_DAY, False
        resolved_ids.append((max(matching_ids, default=next_id), not matching_ids))
        if not matching_ids:
            versions.append([next_id, code, *attributes, day, None, True])
            next_id += 1
    return versions, resolved_ids


def get_version_as_of(versions, code, day, current_is_open=False):
    """Return the highest-id version of ``code`` that is valid on ``day``, or None."""
    valid_versions = [
        version
        for version in versions
        if code is not None and version[1] == code and version[4] <= day
        if version[5] is None or day <= version[5] or (current_is_open and version[6])
    ]
    return max(valid_versions, key=lambda version: version[0], default=None)


def replay_statuses(versions, entries):
    """Return the replay status of each (day, code), based on its last entry."""
    statuses = {}
    for day, code, *attributes in entries:
        latest_start = max(
            (version[4] for version in versions if version[1] == code), default=None
        )
        valid_version = get_version_as_of(versions, code, day, current_is_open=True)
        if latest_start is None or day > latest_start:
            statuses[day, code] = "apply"
        elif valid_version and list(valid_version[2:4]) == attributes:
            statuses[day, code] = "skip"
        else:
            statuses[day, code] = "correction" if day == latest_start else "backdated"
    return statuses
