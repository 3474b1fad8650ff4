"""Catalog descriptions for the mart tables and their columns."""

TABLE_DESCRIPTIONS = {
    "dim_intensities": "One row per damage rating on the F and EF scales, and one for unrated events.",
    "fct_events": "One row per confirmed tornado segment, or per preliminary report after the confirmed cutoff.",
    "agg_annual": "Alabama's tornado counts for each local year.",
    "agg_county": "Tornado counts, injuries and the highest rating for each Alabama county.",
    "agg_monthly": "Tornado counts for each region and calendar month, pooled over all years.",
}

COLUMN_DESCRIPTIONS = {
    "event_key": "Source system and event id joined by a colon; unique across both feeds.",
    "event_id": "The confirmed feed's own id, or a report's content hash.",
    "occurred_at": "Start on the local clock; UTC for reports. Decides the year and the month.",
    "occurred_at_utc": "Start in UTC. Decides order and the cutoff.",
    "occurred_at_utc_offset": "Offset of the local clock from UTC, as a sign and hh:mm.",
    "state": "Postal code of the state.",
    "county": "County as its feed spells it.",
    "begin_location": "Place nearest to the start, or to the sighting.",
    "end_location": "Place nearest to the end; null for reports.",
    "rating_code": "Damage rating: F0 to F5, EF0 to EF5 or Unknown; null for reports.",
    "scale_system": "Scale of the rating: F, EF or Unknown.",
    "rating_value": "Step on the scale, 0 to 5; null if unrated.",
    "intensity_class": "Weak, Strong, Violent, Unknown or Preliminary report.",
    "wind_estimate_low_mph": "Lowest wind that the rating implies; inferred from damage, not measured.",
    "wind_estimate_high_mph": "Highest wind that the rating implies; null if unknown or unbounded.",
    "wind_estimate_note": "How to read the wind estimate.",
    "path_length_miles": "Length of the damage path in miles.",
    "path_width_yards": "Width of the damage path in yards.",
    "begin_latitude": "Latitude of the start, or of the sighting, in degrees.",
    "begin_longitude": "Longitude of the start, or of the sighting, in degrees.",
    "end_latitude": "Latitude of the end in degrees.",
    "end_longitude": "Longitude of the end in degrees.",
    "injuries": "People directly injured by confirmed tornadoes; null where there are only reports.",
    "fatalities": "People directly killed; null for reports.",
    "property_damage_usd": "Damage to property in dollars of the time; null if unknown.",
    "crop_damage_usd": "Damage to crops in dollars of the time; null if unknown.",
    "narrative": "Account of the damage, or the observer's remark.",
    "source_url": "Address of the feed that the row came from.",
    "is_alabama": "Whether the event is in region alabama.",
    "is_dixie_cohort": "Whether the event is in region dixie.",
    "is_tornado_cohort": "Whether the event is in region tornado.",
    "source_attribution": "Kind of observer who made a report; null for confirmed events.",
    "wfo": "Forecast office that issued a report; null for confirmed events.",
    "record_status": "confirmed or preliminary.",
    "source_system": "Feed that the row came from.",
    "is_surveyed_track": "Always false: the coordinates are endpoints, not a track.",
    "year": "Calendar year on the local clock; null for undated events.",
    "region": "alabama, dixie or tornado. Regions overlap, so they don't add up.",
    "month_number": "Month on the local clock, 1 to 12.",
    "month": "Three-letter English name of the month.",
    "confirmed_tornadoes": "Number of confirmed rows.",
    "preliminary_tornado_reports": "Number of reports; several may describe one tornado.",
    "significant_tornadoes": "Number of confirmed rows rated 2 or higher on either scale.",
    "max_rating": "Highest rating among the confirmed rows.",
}
