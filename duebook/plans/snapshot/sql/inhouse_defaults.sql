${inhouse_snapshot}
