"""Column lists of the dump tables and of the post table."""

from __future__ import annotations

# Full attribute lists of the five stored dump tables (besides SourceId).
TABLE_COLUMNS = {
    "posts": ("Id", "PostTypeId", "AcceptedAnswerId", "ParentId", "CreationDate", "ViewCount",
              "OwnerUserId", "Title", "Tags", "Body", "LastActivityDate"),
    "users": ("Id", "Reputation", "CreationDate", "DisplayName", "LastAccessDate", "Location",
              "Views", "AccountId"),
    "votes": ("Id", "PostId", "VoteTypeId", "UserId", "CreationDate", "BountyAmount"),
    "comments": ("Id", "PostId", "Score", "Text", "CreationDate", "UserId", "UserDisplayName"),
    "badges": ("Id", "UserId", "Name", "Date", "Class", "TagBased"),
}

# The five dump files of a site, keyed by table name.
DUMP_FILES = {
    "posts": "Posts.xml",
    "users": "Users.xml",
    "votes": "Votes.xml",
    "comments": "Comments.xml",
    "badges": "Badges.xml",
}

# Output column order of the post table.
POST_TABLE_COLUMNS = (
    "PostId", "PostTypeId", "CreationDate", "UserId", "Tags", "Comments",
    "ParentId", "Acceptance", "Upvotes", "Downvotes", "UserDate", "LastAccess",
    "Reputation", "Badges", "ViewCount", "SourceId",
)

POST_TABLE_COUNTS = ("Comments", "Acceptance", "Upvotes", "Downvotes", "Badges")

POST_TABLE_DDL = ", ".join(
    f"{c} {'BIGINT' if c in POST_TABLE_COUNTS else 'STRING'}" for c in POST_TABLE_COLUMNS
)

# Vote kinds counted on the post table, compared as exact text.
ACCEPT_VOTE, UP_VOTE, DOWN_VOTE = "1", "2", "3"
BOUNTY_START_VOTE, BOUNTY_CLOSE_VOTE = "8", "9"
QUESTION_TYPE, ANSWER_TYPE = "1", "2"
# The user that a site's own doings are booked on.
SYSTEM_USER = "-1"
