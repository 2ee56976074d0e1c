from guildbook.cli import main

main()
