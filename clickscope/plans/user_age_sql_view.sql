SELECT user_id, name, age FROM user_info WHERE age >= 18
