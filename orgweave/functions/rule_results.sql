-- include: functions/plain_text.sql
-- include: functions/ruled_text.sql
