SELECT profile.event_id, if(stars.path IS NULL, -1, stars.as_float) AS stars,
    if(phone.path IS NULL, 'unknown', phone.text) AS alternate_mobile_no,
    if(quiet.path IS NULL, 21, quiet.as_int) AS quiet_from
FROM distinct_snapshots AS profile
LEFT JOIN profile_members AS stars
    ON stars.event_id = profile.event_id AND stars.path = ['rating', 'stars']
LEFT JOIN profile_members AS phone
    ON phone.event_id = profile.event_id AND phone.path = ['business_card', 'alternate_mobile_no']
LEFT JOIN profile_members AS quiet ON quiet.event_id = profile.event_id
    AND quiet.path = ['settings', 'reminders', 'sms', 'quiet', 'from', 'hour']
