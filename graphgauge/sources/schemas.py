"""Schemas of the tabular inputs. Timestamps are in UTC and stored without a time zone."""

LINES = "file_name string, line string"
NUMBERED_LINES = "file_name string, line_no bigint, line string"
EVENTS = "event_id bigint, src bigint, dst bigint, created_at timestamp_ntz, loaded_at timestamp_ntz"
CHANGES = (
    "change_id bigint, src bigint, dst bigint, op string, changed_at timestamp_ntz"
)
